WITH c AS (SELECT player_id, coalesce(sum(HR), 0)::BIGINT AS HR, coalesce(sum(H), 0)::BIGINT AS H, coalesce(sum(BB), 0)::BIGINT AS BB
           FROM (SELECT DISTINCT * FROM batting) GROUP BY player_id)
SELECT * FROM c a WHERE NOT EXISTS (
  SELECT 1 FROM c b WHERE b.HR >= a.HR AND b.H >= a.H AND b.BB >= a.BB AND (b.HR > a.HR OR b.H > a.H OR b.BB > a.BB))
