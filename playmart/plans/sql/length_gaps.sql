-- uses: match_by_name
SELECT DISTINCT length, duration, gap FROM match_by_name WHERE gap IS NOT NULL
