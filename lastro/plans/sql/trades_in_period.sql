-- needs: rebuild_cost_basis
SELECT * FROM rebuild_cost_basis WHERE trade_date BETWEEN '2024-01-01' AND '2024-12-31'
