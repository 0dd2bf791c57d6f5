-- Every item with its first payload, and the text in it if it is decodable.
SELECT item.*, first_part.payload, first_part.content
FROM manifest_items AS item
LEFT JOIN (SELECT * FROM definition_parts WHERE part_pos = 0) AS first_part
    USING (deploy_id, item_pos)
