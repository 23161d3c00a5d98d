SELECT page_id, item_no, snapshot_at, request_offset, stream_id, game, viewers, stream_type, created_at,
  channel_id, channel_name, display_name, language FROM streams
