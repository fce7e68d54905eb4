-- Archives without a committed convert entry for their exact path.
SELECT a.path, a.modified_at FROM workbook_archives a
WHERE NOT EXISTS (SELECT 1 FROM landing_log l
                  WHERE l.path = a.path AND l.stage = 'convert' AND l.status = 'committed')
