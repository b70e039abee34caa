WITH l AS (
  SELECT line_id, file, line_no, value,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
  FROM rating_lines
),
b AS (SELECT * FROM l WHERE line <> 'userId,movieId,rating,timestamp'),
f AS (
  SELECT *, string_split(line, ',') AS parts FROM b
),
t AS (
  SELECT *,
    trim(parts[1], ' ' || chr(9)) AS f1, trim(parts[2], ' ' || chr(9)) AS f2,
    trim(parts[3], ' ' || chr(9)) AS f3, trim(parts[4], ' ' || chr(9)) AS f4
  FROM f
),
c AS (
  SELECT *,
    CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS u1,
    CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS i1,
    CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f3 AS DOUBLE) END AS r1,
    CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS t1
  FROM t
),
parsed AS (
  SELECT line_id, file, line_no, value, u1, i1, r1, t1,
    coalesce(len(parts) >= 4 AND u1 IS NOT NULL AND i1 IS NOT NULL AND t1 IS NOT NULL
             AND r1 IS NOT NULL AND isfinite(r1), false) AS is_valid
  FROM c
)
SELECT line_id, value FROM b
