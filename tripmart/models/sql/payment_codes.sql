SELECT md5(payment_type::VARCHAR) AS payment_type_sk, payment_type, description
FROM (
    VALUES (-1, 'Unknown/Null'), (0, 'Unspecified'), (1, 'Credit Card'), (2, 'Cash'),
           (3, 'No Charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided Trip')
) AS codes (payment_type, description)
