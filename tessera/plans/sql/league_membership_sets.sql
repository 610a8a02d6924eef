SELECT player_id, bool_or(lg_id = 'AL') AS in_al, bool_or(lg_id = 'NL') AS in_nl,
       CASE WHEN bool_or(lg_id = 'AL') AND bool_or(lg_id = 'NL') THEN 'both'
            WHEN bool_or(lg_id = 'AL') THEN 'al_only' ELSE 'nl_only' END AS membership
FROM batting WHERE lg_id IN ('AL', 'NL') GROUP BY player_id
