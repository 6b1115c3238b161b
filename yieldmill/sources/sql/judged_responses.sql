SELECT DISTINCT *,
       coalesce(failure IS NULL
                AND json_type(try_cast(body AS JSON)) = if(feed = 'info', 'OBJECT', 'ARRAY'),
                false) AS good
FROM vendor_responses
WHERE feed IN ('prices', 'dividends', 'info')
