-- Codes outside their domain, with the valid code each probably means.
WITH codes AS (
    SELECT 'status' AS column_name, unnest(['Entregue', 'Em trânsito', 'Cancelado']) AS code
    UNION ALL SELECT 'payment_method', unnest(['Cartão de crédito', 'Boleto', 'Pix'])
    UNION ALL SELECT 'customer_state', unnest(['SP', 'RJ', 'MG', 'PR', 'RS', 'SC', 'BA', 'PE', 'CE', 'GO', 'DF'])
), found AS (
    SELECT column_name, value, count(*) AS row_count
    FROM {{ exported_orders }} UNPIVOT (value FOR column_name IN (status, payment_method, customer_state))
    GROUP BY ALL
)
SELECT found.*, code AS suggested
FROM found
LEFT JOIN codes ON codes.column_name = found.column_name AND lower(code) = lower(nfc_normalize(trim(value, ' ')))
WHERE code IS DISTINCT FROM value
