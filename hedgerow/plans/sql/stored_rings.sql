-- Where each ring lies in the WKB of its area. Positions count hexadecimal digits from 1.
WITH RECURSIVE walk AS (
    SELECT area_code, hex(geometry) AS wkb, true AS little, 0 AS polygon, 0 AS ring, 0::BIGINT AS rings_left,
           if(hex(geometry[2:5]) IN ('06000000', '00000006'), 19, 1)::BIGINT AS next, 0::BIGINT AS size
    FROM boundaries
    UNION ALL
    SELECT area_code, wkb, is_little, polygon + is_header::INT, if(is_header, 0, ring + 1),
           if(is_header, number, rings_left - 1), next + if(is_header, 18, 8 + 32 * number), number
    FROM (
        SELECT *, rings_left = 0 AS is_header, if(is_header, wkb[next:next + 1] = '01', little) AS is_little,
               substr(wkb, next + if(is_header, 10, 0), 8) AS word,
               ('0x' || if(is_little, word[7:8] || word[5:6] || word[3:4] || word[1:2], word))::BIGINT AS number
        FROM walk WHERE next < length(wkb)
    )
)
SELECT area_code, polygon, ring, little, substr(wkb, next - 32 * size, 32 * size) AS digits FROM walk WHERE ring > 0
