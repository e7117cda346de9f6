-- uses: stream_price_edits
SELECT * EXCLUDE (new_edit_id) FROM stream_price_edits
