-- needs: readable_quotes
SELECT * EXCLUDE (provider) FROM readable_quotes WHERE provider = 'binance'
