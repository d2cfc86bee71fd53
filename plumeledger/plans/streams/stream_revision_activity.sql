SELECT date_trunc('week', make_timestamp(epoch_us(filed_at)))::DATE AS week_start, {{ text(province) }} AS province,
       count(*) AS revision_count, count(*) FILTER (withdrawn) AS withdrawal_count,
       count(*) FILTER (epoch_us(published_at) - epoch_us(filed_at) > 31 * 86400e6) AS late_count
FROM (SELECT DISTINCT * FROM gas_revisions)
WHERE filed_at IS NOT NULL
GROUP BY ALL
