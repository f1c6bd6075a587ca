-- A row per form and list; a null list is empty.
UNPIVOT (
    SELECT submission_id, vendor_name, coalesce(COLUMNS('^(desc|ext|attr|int|pack|asset|level)_.*'), []) FROM product_forms)
ON COLUMNS(* EXCLUDE (submission_id, vendor_name)) INTO NAME field_name VALUE entries
