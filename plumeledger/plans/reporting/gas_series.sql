FROM (SELECT year, lower(gas_type) AS gas, total_co2e_tonnes FROM {{ trend_by_gas }})
PIVOT (sum(total_co2e_tonnes) FOR gas IN ('co2', 'ch4', 'n2o', 'hfc', 'pfc', 'sf6') GROUP BY year)
