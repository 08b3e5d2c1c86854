WITH messages AS (SELECT DISTINCT * EXCLUDE (delivery_id, received_at) FROM $parsed_messages WHERE readable)
SELECT * EXCLUDE (payload, readable) FROM $graded(messages)
