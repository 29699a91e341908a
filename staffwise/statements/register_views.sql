SELECT 'analisi_per_reparto' AS vista, count(*)::BIGINT AS numero_righe FROM ({view_by_department})
UNION ALL SELECT 'analisi_per_fascia_eta', count(*)::BIGINT FROM ({view_by_age_band})
UNION ALL SELECT 'analisi_per_anzianita', count(*)::BIGINT FROM ({view_by_seniority})
