SELECT evento_id, dipendente_id, tipo, valido_dal, ricevuto_il, reparto, stipendio, nome, cognome, eta,
  consegne::BIGINT AS consegne
FROM ({first_deliveries})
