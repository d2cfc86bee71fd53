SELECT province, top_emitters, no_record, no_plan, no_plan_co2e_tonnes
FROM {{ gap_by_sector_and_province }}
WHERE grain = 'province'
