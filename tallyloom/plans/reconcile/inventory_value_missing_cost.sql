-- Variants with positive stated stock but no landed cost.
SELECT variant_id, inventory_quantity AS units FROM product_variants
WHERE inventory_quantity > 0 AND variant_id NOT IN (SELECT variant_id FROM po_lines WHERE variant_id IS NOT NULL)
