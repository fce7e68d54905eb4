-- Lines without exact duplicates.
SELECT DISTINCT * FROM invoice_lines
