SELECT customer_number, a.check_number AS first_check, b.check_number AS second_check, amount,
       (b.payment_date - a.payment_date)::INT AS days_apart
FROM payments a
JOIN payments b USING (customer_number, amount)
WHERE amount > 0 AND days_apart <= 3 AND (a.payment_date, a.check_number) < (b.payment_date, b.check_number)
