SELECT nullif(region_id, '') AS region_id, nullif(geo, '') AS geo,
       nullif(sales_region, '') AS sales_region, nullif(country, '') AS country
FROM bronze_regions
