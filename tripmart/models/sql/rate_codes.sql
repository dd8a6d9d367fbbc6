SELECT md5(ratecode_id::VARCHAR) AS ratecode_sk, ratecode_id, description
FROM (
    VALUES (-1, 'Unknown/Null'), (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'),
           (4, 'Nassau or Westchester'), (5, 'Negotiated fare'), (6, 'Group ride'),
           (99, 'Other/Unspecified')
) AS codes (ratecode_id, description)
