-- with: feed
SELECT batch_id,
  list_filter(['transaction_id', 'item', 'quantity', 'price_per_unit', 'total_spent', 'payment_method', 'location',
               'transaction_date'], lambda r: NOT list_contains(cols, r)) AS missing,
  list_filter(cols, lambda t: t NOT IN ('transaction_id', 'item', 'quantity', 'price_per_unit', 'total_spent',
                                   'payment_method', 'location', 'transaction_date')) AS extra,
  list_has_all(cols, ['transaction_id', 'item', 'quantity', 'price_per_unit', 'total_spent', 'payment_method',
                      'location', 'transaction_date']) AS ok
FROM titles
