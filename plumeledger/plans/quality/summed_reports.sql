SELECT *, coalesce(list_sum([co2_tonnes, ch4_co2e, n2o_co2e, hfc_co2e, pfc_co2e, sf6_co2e]), 0) AS summed
FROM {{ typed_gas_reports }}
