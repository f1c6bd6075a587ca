-- Every cross-reference in both directions; a node is a brand and a part number.
SELECT DISTINCT unnest([[vendor, sku], cells[2:3]]) AS node, unnest([cells[2:3], [vendor, sku]]) AS other
FROM stored_details
WHERE sheet = 'Part_Interchange' AND cells[1] IS DISTINCT FROM 'D' AND cells[2] <> '' AND cells[3] NOT IN ('', 'N/A')
