WITH RECURSIVE links AS MATERIALIZED {{interchange_links}},
reach AS (
    SELECT node, node AS member FROM links
    UNION
    SELECT reach.node, links.other FROM reach JOIN links ON links.node = reach.member)
SELECT node[1] AS brand, node[2] AS part_number, min(member)[1] AS group_brand, min(member)[2] AS group_part_number,
       count(*) AS group_size
FROM reach
GROUP BY node
