-- uses: facts
SELECT * FROM facts WHERE start_time >= TIMESTAMP '2020-12-28'
           AND start_time < TIMESTAMP '2021-01-04'
