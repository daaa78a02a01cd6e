-- Order lines with exact revenue: as a decimal, and in nano-dollars for exact division.
-- Rounded half away from zero, x nano-dollars over n are (2x + sign(x) n cent) // (2 n cent) cents.
SELECT *, unit_price::VARCHAR::DECIMAL(24, 9) AS exact_price, exact_price * quantity AS dollars,
       (exact_price * 1000000000)::HUGEINT AS nano_price, nano_price * quantity AS nanos
FROM {{order_items}}
