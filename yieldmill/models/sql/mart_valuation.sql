-- uses: company_figures
WITH beside_peers AS (
    SELECT *, trailing_pe AS exact_ratio,
           round(median(trailing_pe) FILTER (sector IS NOT NULL) OVER peers, 2) AS peers_ratio,
           round(median(ev_to_ebitda) FILTER (sector IS NOT NULL) OVER peers, 2) AS peers_multiple
    FROM company_figures
    WINDOW peers AS (PARTITION BY sector)
)
SELECT ticker, company_name, sector, market_cap,
       round(trailing_pe, 2) AS trailing_pe, round(forward_pe, 2) AS forward_pe,
       round(ev_to_ebitda, 2) AS ev_to_ebitda, round(price_to_book, 2) AS price_to_book,
       peers_ratio AS sector_median_pe, peers_multiple AS sector_median_ev_ebitda,
       if(peers_ratio = 0, exact_ratio * 'inf'::DOUBLE, round(exact_ratio / peers_ratio - 1, 4))
           AS pe_vs_sector_pct,
       exact_ratio < peers_ratio AS below_sector_median_pe, current_yield_pct, payout_ratio_pct,
       round(trailing_eps, 4) AS trailing_eps, round(book_value, 4) AS book_value,
       fifty_two_week_low, fifty_two_week_high
FROM beside_peers
