WITH objects AS (SELECT *, if(json_valid(terms), terms, '{}')::JSON AS parsed FROM discounts),
typed AS (
    -- A term's JSON text keeps its quotes, point or exponent, so only integers match.
    SELECT id, discount_type, active,
           TRY_CAST(regexp_extract(parsed -> 'percentage', '^-?\d+$') AS INT) AS percentage,
           TRY_CAST(regexp_extract(parsed -> 'value', '^-?\d+$') AS INT) AS value,
           TRY_CAST(regexp_extract(parsed -> 'must_by', '^-?\d+$') AS INT) AS must_by,
           TRY_CAST(regexp_extract(parsed -> 'get_for_free', '^-?\d+$') AS INT) AS get_for_free
    FROM objects
)
SELECT *, CASE discount_type
              WHEN 'percentage' THEN percentage IS NOT NULL
              WHEN 'const' THEN value IS NOT NULL
              WHEN 'extra_for_free' THEN must_by IS NOT NULL AND get_for_free IS NOT NULL
              ELSE false
          END AS complete
FROM typed
