SELECT *
FROM ${ux_profile}
LEFT JOIN ${session_profile} USING (client_id)
