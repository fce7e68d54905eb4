-- Lines per class: sale, return, both or neither.
SELECT CASE WHEN COALESCE(quantity > 0 AND unit_price > 0, false) AND COALESCE(starts_with(invoice_no, 'C'), false) THEN 'both'
            WHEN COALESCE(quantity > 0 AND unit_price > 0, false) THEN 'sale'
            WHEN COALESCE(starts_with(invoice_no, 'C'), false) THEN 'return' ELSE 'neither' END AS line_class,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM invoice_lines GROUP BY 1
