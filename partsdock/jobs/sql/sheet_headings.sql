SELECT sheet, string_split(headings, ', ') AS headings
FROM (VALUES
    ('Item_Master', 'Vendor, Part Number, UNSPSC, HazmatFlag, Product Status, Barcode Type, Barcode Number, '
        || 'Quantity UOM, Quantity Size, VMRS Code'),
    ('Descriptions', 'SKU, Description Change Type, Description Code, Description Value, Sequence'),
    ('Extended_Info', 'SKU, Extended Info Change Type, Extended Info Code, Extended Info Value'),
    ('Attributes', 'SKU, Attribute Change Type, Attribute Name, Attribute Value'),
    ('Part_Interchange', 'SKU, Part Interchange Change Type, Brand Label, Part Number'),
    ('Packages', 'SKU, Package Change Type, Package UOM, Package Quantity of Eaches, Weight UOM, Weight, Dimension UOM, '
        || 'Merch Length, Merch Width, Merch Height, Ship Length, Ship Width, Ship Height'),
    ('Digital_Assets', 'SKU, Digital Change Type, Media Type, File Name, File Path'),
    ('Pricing', 'Vendor, Part Number, Pricing Method, Currency, MOQ Unit, MOQ, Pricing Change Type, Pricing Type, '
        || 'List Price, Jobber Price, Discount %, Multiplier, Pricing Amount, '
        || regexp_replace('AB_MB_SK BC NL NS NB_QC PEI YK ', '(\w+) ', 'EHC \1 Each, EHC \1 Case, ', 'g')
        || 'Tier Min Qty, Tier Max Qty, Effective Date, Start Date, End Date, Core Part Number, Core Cost, Notes')
) AS sheets(sheet, headings)
