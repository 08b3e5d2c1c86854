WITH centred AS (
    SELECT src_seq, ship_id, fuel_type, fuel_per_nm, median(fuel_per_nm) OVER peers AS group_median
    FROM $measured(voyages)
    WHERE ship_id IS NOT NULL AND fuel_type IS NOT NULL
    WINDOW peers AS (PARTITION BY ship_id, fuel_type)
    QUALIFY count(*) OVER peers >= 10
), spread AS (
    SELECT *, median(abs(fuel_per_nm - group_median)) OVER (PARTITION BY ship_id, fuel_type) AS group_mad
    FROM centred
    QUALIFY group_mad >= 1e-9
)
SELECT *, 0.6745e0 * (fuel_per_nm - group_median) / nullif(group_mad, 0) AS score FROM spread WHERE abs(score) > 3.5
