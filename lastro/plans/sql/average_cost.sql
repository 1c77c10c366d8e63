-- needs: rebuild_cost_basis
SELECT * FROM rebuild_cost_basis
