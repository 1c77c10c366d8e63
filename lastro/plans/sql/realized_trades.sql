-- needs: rebuild_cost_basis
SELECT *, if(quantity < 0, -quantity * (price - avg_price) - taxes, 0) AS gain FROM rebuild_cost_basis
