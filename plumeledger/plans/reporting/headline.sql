SELECT *, {{ half_even_quotient([no_plan * 1000, top_emitters]) }} / 10 AS no_plan_pct
FROM (SELECT count(*) AS top_emitters, count(*) FILTER (has_p2_plan = 0) AS no_plan FROM {{ top_emitters }})
WHERE top_emitters > 0
