SELECT *, pair || '_1m_UTC_' || from_date || '_' || to_date AS stem FROM deliveries
