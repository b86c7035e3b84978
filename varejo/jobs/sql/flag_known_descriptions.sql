-- Every raw row flagged against the brand map; each matching brand row yields a row.
SELECT r.produto, r."localtimestamp",
       CASE WHEN b.description IS NULL THEN 'unmatched' ELSE 'matched' END AS match_unmatch
FROM sellout_raw r LEFT JOIN brand_map b
  ON trim(upper(b.description), ' ') = trim(upper(r.produto), ' ')
