WITH modes AS (
    SELECT
        (SELECT mode(tag ORDER BY tag) FROM (SELECT unnest(tags) AS tag FROM reviews)) AS usual_tag,
        mode(device.kind ORDER BY device.kind) AS usual_kind,
        mode(device.app_build ORDER BY device.app_build) AS usual_build,
        min(device.app_build)::DOUBLE AS low,
        max(device.app_build)::DOUBLE AS high
    FROM reviews
)
SELECT
    review_id,
    list_transform(
        tags, lambda tag: regexp_replace(coalesce(tag, usual_tag), '[^a-zA-Z ]', '', 'g')
    ) AS tags,
    regexp_replace(coalesce(device.kind, usual_kind), '[^a-zA-Z ]', '', 'g') AS device_kind,
    coalesce(device.app_build, usual_build) AS device_app_build,
    if(low = high, 0.5, (device_app_build - low) / (high - low)) AS normalized_device_app_build
FROM reviews, modes
