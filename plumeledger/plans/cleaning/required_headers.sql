SELECT unnest(datasets) AS dataset, column_name, header
FROM (VALUES
    (['gas', 'source'], 'ghgrp_id', 'GHGRP ID No. / No d''identification du PDGES'),
    (['gas', 'source'], 'report_year', 'Reference Year / Année de référence'),
    (['gas', 'source'], 'facility_name', 'Facility Name / Nom de l''installation'),
    (['gas', 'source'], 'province', 'Facility Province or Territory / Province ou territoire de l''installation'),
    (['gas', 'source'], 'npri_id', 'Facility NPRI ID / Numéro d''identification de l''INRP'),
    (['gas'], 'naics_code', 'Facility NAICS Code / Code SCIAN de l''installation'),
    (['gas'], 'naics_description',
     'English Facility NAICS Code Description / Description du code SCIAN de l''installation en anglais'),
    (['gas'], 'co2_tonnes', 'CO2 (tonnes)'),
    (['gas'], 'ch4_tonnes', 'CH4 (tonnes)'),
    (['gas'], 'ch4_co2e', 'CH4 (tonnes CO2e / tonnes éq. CO2)'),
    (['gas'], 'n2o_tonnes', 'N2O (tonnes)'),
    (['gas'], 'n2o_co2e', 'N2O (tonnes CO2e / tonnes éq. CO2)'),
    (['gas'], 'hfc_co2e', 'HFC Total (tonnes CO2e / tonnes éq. CO2)'),
    (['gas'], 'pfc_co2e', 'PFC Total (tonnes CO2e / tonnes éq. CO2)'),
    (['gas'], 'sf6_tonnes', 'SF6 (tonnes)'),
    (['gas'], 'sf6_co2e', 'SF6 (tonnes CO2e / tonnes éq. CO2)'),
    (['source'], 'source_code', 'Emission Source / Source d''emission'),
    (['source'], 'source_co2e',
     'Total Emissions from Source (tonnes CO2e) / Émissions totales de la Source (tonnes éq. CO2)  - excl. CO2bio'),
    (['p2'], 'npri_id', 'npri_id'),
    (['p2'], 'ghgrp_id', 'ghgrp_id'),
    (['p2'], 'report_year', 'year'),
    (['p2'], 'facility_name', 'facility_name'),
    (['p2'], 'province', 'province'),
    (['p2'], 'naics_code', 'naics_code'),
    (['p2'], 'has_p2_plan', 'has_p2_plan'),
    (['p2'], 'has_p2_activity', 'has_p2_activity')
) AS required(datasets, column_name, header)
