SELECT *, concat_ws(',',
    if(date IS NULL, 'no_date', NULL),
    if(close IS NULL OR close <= 0, 'bad_close', NULL),
    if(open + high + low + volume IS NULL, 'missing_value', NULL),
    if(high < low OR open > high OR close > high OR open < low OR close < low, 'bad_range', NULL),
    if(volume < 0, 'negative_volume', NULL)) AS reasons
FROM raw_prices
WHERE reasons <> ''
