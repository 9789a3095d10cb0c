SELECT valid_messages.* FROM gps_messages JOIN valid_messages USING (message_id)
