SELECT *, {{ half_even_quotient([no_plan * 1000, with_record]) }} / 10 AS no_plan_pct,
       {{ half_even_quotient([no_record * 1000, top_emitters]) }} / 10 AS no_record_pct
FROM (
    SELECT count(*) AS top_emitters, count(*) FILTER (lacks_record) AS no_record,
           count(*) FILTER (NOT lacks_record) AS with_record,
           count(*) FILTER (NOT lacks_record AND has_p2_plan = 0) AS no_plan
    FROM {{ top_emitters }}
)
WHERE top_emitters > 0
