SELECT deploy_id, map_pos, kind, old_id, new_id FROM identifier_pairs
