SELECT count(*) AS total, count(*) - count(founded_at) AS missing,
       count(derived_founded_at) - count(founded_at) AS recovered, missing / nullif(total, 0) AS missing_share
FROM $objects_with_derived_founded
