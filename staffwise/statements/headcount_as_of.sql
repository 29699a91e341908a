SELECT reparto, count(*)::BIGINT AS numero_dipendenti FROM ({employee_state}) WHERE in_forza GROUP BY reparto
