SELECT riga, id, riga_tenuta, id_tenuto FROM ({survivors}) WHERE copy_rank > 1
