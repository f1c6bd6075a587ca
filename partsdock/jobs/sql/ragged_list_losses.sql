SELECT submission_id, section_name, kept_entries, max(len(entries))::INT AS longest_list,
       sum(len(list_filter(entries[kept_entries + 1:], lambda entry: trim(entry, blanks) <> '')))::BIGINT AS lost_values
FROM (
    SELECT *, split_part(field_name, '_', 1) AS section_name, {{white_space}} AS blanks,
           (min(len(entries)) FILTER (section_name <> 'level' OR field_name = 'level_type')
               OVER (PARTITION BY submission_id, section_name))::INT AS kept_entries
    FROM {{form_lists}})
GROUP BY submission_id, section_name, kept_entries
HAVING lost_values > 0
