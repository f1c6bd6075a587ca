WITH RECURSIVE links AS (
    SELECT vendor, sku, core_part_number FROM {{price_rows}}
    WHERE pricing_method = 'Core Pricing' AND core_part_number <> ''
    QUALIFY row_number() OVER (PARTITION BY vendor, sku ORDER BY submission_id DESC, pos DESC) = 1
        AND pricing_change_type <> 'D'),
chains AS (
    SELECT vendor, sku, core_part_number AS final_core, 1 AS hops FROM links
    WHERE NOT EXISTS (FROM links AS onward WHERE onward.vendor = links.vendor AND onward.sku = links.core_part_number)
    UNION ALL
    SELECT links.vendor, links.sku, final_core, hops + 1
    FROM chains JOIN links ON links.vendor = chains.vendor AND links.core_part_number = chains.sku)
SELECT vendor, sku, core_part_number, final_core, hops, hops IS NULL AS circular
FROM links LEFT JOIN chains USING (vendor, sku)
