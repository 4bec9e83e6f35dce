-- uses: plays
WITH members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, session_id) AS basket, artist
    FROM plays WHERE artist IS NOT NULL AND session_id IS NOT NULL AND user_id <> ''
), ones AS (
    SELECT basket, [artist] AS artists FROM members
    QUALIFY count(*) OVER (PARTITION BY artist) >= 20
), twos AS (
    SELECT basket, list_append(artists, artist) AS grown FROM ones JOIN members USING (basket)
    WHERE artist > artists[-1] QUALIFY count(*) OVER (PARTITION BY grown) >= 20
), threes AS (
    SELECT basket, list_append(twos.grown, artist) AS trio FROM twos JOIN members USING (basket)
    WHERE artist > twos.grown[-1] QUALIFY count(*) OVER (PARTITION BY trio) >= 20
), fours AS (
    SELECT basket, list_append(trio, artist) AS quartet FROM threes JOIN members USING (basket)
    WHERE artist > trio[-1] QUALIFY count(*) OVER (PARTITION BY quartet) >= 20
)
SELECT grown AS artists, CAST(len(grown) AS INTEGER) AS set_size, count(*) AS n_sessions,
       count(*) / (SELECT max(basket) FROM members) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY grown
