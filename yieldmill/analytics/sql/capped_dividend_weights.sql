-- uses: newest_snapshots
WITH RECURSIVE members AS (
    SELECT ticker, currency,
           market_cap * dividend_yield / sum(market_cap * dividend_yield) OVER index AS raw_weight,
           3 / count(*) OVER index AS cap
    FROM newest_snapshots
    WHERE currency IS NOT NULL AND market_cap > 0 AND dividend_yield > 0
      AND ticker IN (SELECT ticker FROM companies WHERE consecutive_years >= 25)
    WINDOW index AS (PARTITION BY currency)
),
scales AS (
    SELECT DISTINCT currency, 1::DOUBLE AS scale, 0::BIGINT AS capped FROM members
    UNION ALL
    SELECT currency,
           (1 - sum(cap) FILTER (scale * raw_weight > cap))
               / sum(raw_weight) FILTER (scale * raw_weight <= cap),
           count(*) FILTER (scale * raw_weight > cap) AS now_capped
    FROM scales JOIN members USING (currency)
    GROUP BY currency, capped
    HAVING now_capped > capped
)
SELECT ticker, currency, raw_weight, least(cap, max(scale) * raw_weight) AS capped_weight
FROM members JOIN scales USING (currency)
GROUP BY ticker, currency, raw_weight, cap
