-- Every stored row once, as the cells of its sheet.
SELECT batch_id, submission_id, stored_at, 0 AS pos, 'Item_Master' AS sheet,
       list_transform([*COLUMNS(* EXCLUDE (batch_id, submission_id, stored_at))], lambda cell: coalesce(cell, '')) AS cells
FROM stored_items
UNION
SELECT batch_id, submission_id, stored_at, pos, 'Pricing',
       list_transform([*COLUMNS(* EXCLUDE (batch_id, submission_id, stored_at, pos, net_price))], lambda cell: coalesce(cell, ''))
FROM stored_prices
UNION
SELECT batch_id, submission_id, stored_at, pos, sheet,
       list_transform(list_resize([sku] || coalesce(cells, []), len(headings)), lambda cell: coalesce(cell, ''))
FROM stored_details JOIN {{sheet_headings}} USING (sheet)
WHERE sheet NOT IN ('Item_Master', 'Pricing')
