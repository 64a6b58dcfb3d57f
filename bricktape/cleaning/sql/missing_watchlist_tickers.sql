SELECT ticker, if(ticker IN (SELECT ticker FROM price_lines), 'empty window', 'no file') AS problem
FROM watchlist
WHERE ticker NOT IN (SELECT ticker FROM window_lines)
UNION ALL
SELECT ticker, 'no metadata'
FROM watchlist
WHERE (manual_name IS NULL OR manual_sector IS NULL)
  AND NOT EXISTS (
      SELECT * FROM company_export
      WHERE symbol = ticker AND company_name IS NOT NULL AND sector IS NOT NULL)
