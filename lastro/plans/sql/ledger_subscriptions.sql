-- needs: routed_entries
SELECT * EXCLUDE (bucket) FROM routed_entries WHERE bucket = 'earn_subscription'
