SELECT sent_at::DATE AS sent_day, count(*) AS deliveries, count(*) FILTER (payload IS NULL) AS withdrawals,
       count(payload) FILTER (NOT readable) AS unreadable,
       count(*) FILTER (received_at > sent_at + INTERVAL 3600 SECONDS) AS late, max(received_at) AS last_received_at
FROM $parsed_messages
GROUP BY sent_day
