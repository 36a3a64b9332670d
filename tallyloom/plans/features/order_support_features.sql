-- Ticket features per order from its first linked ticket.
WITH f AS (
  SELECT related_order_id AS order_id,
         arg_min({'c': category, 'ch': channel, 'r': resolved_by, 't': resolution_time_minutes, 's': satisfaction_rating}, ticket_id) AS f,
         count(*) AS ticket_count
  FROM support_tickets WHERE related_order_id IS NOT NULL GROUP BY 1
)
SELECT order_id, 1 AS has_ticket, f.c AS ticket_category, f.ch AS support_channel, coalesce(f.r, 'none') AS resolved_by,
       coalesce(f.t, 0.0) AS resolution_time_minutes, f.s AS satisfaction_rating, ticket_count
FROM f
