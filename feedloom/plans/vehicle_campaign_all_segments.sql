-- Every month and product segment tiled with the inverted vehicle quintile (ties broken by ids).
SELECT as_of_date, asset_class, vehicle_wrapper, contact_id, crd_number, sales_rank_12mo, rank_aum,
  6 - NTILE(5) OVER (
    PARTITION BY as_of_date, asset_class, vehicle_wrapper
    ORDER BY sales_rank_12mo IS NULL, sales_rank_12mo NULLS LAST, rank_aum NULLS LAST,
      contact_id NULLS LAST, crd_number NULLS LAST
  ) AS segment_quintile
FROM advisor_vehicle
