-- One row with the list of all days from the first order to the last.
SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)::DATE[] AS days FROM order_headers
