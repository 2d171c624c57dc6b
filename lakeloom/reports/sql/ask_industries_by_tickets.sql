SELECT rank() OVER (ORDER BY support_tickets DESC)::INTEGER AS rank_no, * FROM {report_tickets_by_industry}
