-- uses: warehouse_build
SELECT relation,
       if(relation IN ('companies', 'mart_valuation', 'mart_sectors'), 1, 2) AS finished_in_run,
       row_count
FROM warehouse_build
WHERE stored_as = 'table'
