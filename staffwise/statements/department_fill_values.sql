SELECT reparto, stipendio_medio, data_mediana, stipendio_mancanti, date_mancanti FROM ({fill_values})
