-- Message counts, customer message length, escalations and first response time per ticket.
WITH t AS (
  SELECT ticket_id, messages,
         list_filter(messages, lambda m: m.sender = 'customer') AS cust,
         list_filter(messages, lambda m: m.sender IN ('bot', 'human')) AS reply
  FROM support_tickets WHERE len(messages) > 0
)
SELECT ticket_id, CAST(len(messages) AS INTEGER) AS msg_count, CAST(len(cust) AS INTEGER) AS customer_msg_count,
       CASE WHEN len(cust) > 0 THEN round_even(list_sum(list_transform(cust, lambda m: coalesce(length(m.body), 0))) / len(cust), 1) ELSE 0.0 END
         AS avg_customer_msg_length,
       CAST(len(list_filter(range(2, len(messages) + 1), lambda i: messages[i].sender = 'human' AND messages[i - 1].sender = 'bot')) AS INTEGER)
         AS n_escalations,
       coalesce(greatest((epoch_us(reply[1].timestamp) - epoch_us(cust[1].timestamp)) / 1e6, 0.0), 0.0) AS response_time_first_seconds
FROM t
