-- The 19 checks on each "part" of the relation "checked", which the including statement defines.
-- A row whose "is_order" is false counts for nothing; it gives a part without orders its lines.
WITH judged AS (
    SELECT part, is_order, unnest([
        ('not_null', 'order_id', 1.0, true, false, order_id IS NULL),
        ('not_null', 'order_date', 1.0, true, false, order_date IS NULL),
        ('not_null', 'customer_id', 1.0, true, false, customer_id IS NULL),
        ('not_null', 'customer_name', 1.0, true, false, customer_name IS NULL),
        ('not_null', 'customer_email', 1.0, true, false, customer_email IS NULL),
        ('not_null', 'product_id', 1.0, true, false, product_id IS NULL),
        ('not_null', 'quantity', 1.0, true, false, quantity IS NULL),
        ('not_null', 'unit_price', 1.0, true, false, unit_price IS NULL),
        ('unique', 'order_id', 1.0, true, order_id IS NULL, copies > 1),
        ('no_padding', 'customer_name', 1.0, true, customer_name IS NULL,
         regexp_matches(customer_name, '^[\t-\r\x{85}\pZ]|[\t-\r\x{85}\pZ]$')),
        ('email_format', 'customer_email', 1.0, true, customer_email IS NULL,
         regexp_matches(customer_email, '[\t-\r\x{85}\pZ]')
         OR NOT regexp_full_match(customer_email, '[^@]+@[^@]+\.[^@]+')),
        ('in_set', 'status', 1.0, true, status IS NULL, status NOT IN ('Entregue', 'Em trânsito', 'Cancelado')),
        ('in_set', 'payment_method', 1.0, true, payment_method IS NULL,
         payment_method NOT IN ('Cartão de crédito', 'Boleto', 'Pix')),
        ('in_set', 'customer_state', 1.0, true, customer_state IS NULL,
         customer_state NOT IN ('SP', 'RJ', 'MG', 'PR', 'RS', 'SC', 'BA', 'PE', 'CE', 'GO', 'DF')),
        ('at_least', 'quantity', 1.0, true, quantity IS NULL, quantity < 1),
        ('at_least', 'unit_price', 0.95, true, unit_price IS NULL, unit_price < 0.01),
        ('null_if_cancelled', 'shipping_date', 1.0, status = 'Cancelado', false, shipping_date IS NOT NULL),
        ('null_if_cancelled', 'review', 1.0, status = 'Cancelado', false, review IS NOT NULL),
        ('after_order', 'shipping_date', 0.98, shipping_date IS NOT NULL, false,
         order_date IS NULL OR shipping_date <= order_date)
    ]::STRUCT(expectation TEXT, column_name TEXT, mostly DECIMAL(3, 2), in_scope BOOL, missing BOOL, fails BOOL)[],
    recursive := true)
    FROM (SELECT *, count(order_id) OVER (PARTITION BY part, order_id) AS copies FROM checked)
)
SELECT part, expectation, column_name,
       count(*) FILTER (is_order AND in_scope) AS element_count,
       count(*) FILTER (is_order AND in_scope AND missing) AS missing_count,
       count(*) FILTER (is_order AND in_scope AND fails) AS unexpected_count,
       judged.mostly::DOUBLE AS mostly,
       element_count - missing_count - unexpected_count >= judged.mostly * (element_count - missing_count) AS success
FROM judged
GROUP BY part, expectation, column_name, judged.mostly
