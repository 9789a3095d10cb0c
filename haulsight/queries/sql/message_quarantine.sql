SELECT message_id, publish_time, reason, payload_bytes, deliveries FROM checked_messages WHERE reason IS NOT NULL
