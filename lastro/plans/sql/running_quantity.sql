-- needs: rebuild_cost_basis
SELECT trade_seq, user_id, ticker, trade_date, quantity, current_quantity FROM rebuild_cost_basis
