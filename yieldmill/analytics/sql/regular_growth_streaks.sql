-- uses: regular_dividends as raw_dividends, growth_streaks
SELECT * FROM growth_streaks
